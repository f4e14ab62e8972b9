-- requires: _star
SELECT * FROM popfact
