-- requires: _star
SELECT * FROM fact
