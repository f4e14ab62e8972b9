-- requires: _marts
SELECT * FROM pcg
