-- requires: _marts
SELECT * FROM trend
