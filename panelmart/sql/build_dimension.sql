-- requires: _star
SELECT * FROM dim
