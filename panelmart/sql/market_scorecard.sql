-- requires: _marts
SELECT * FROM scorecard
