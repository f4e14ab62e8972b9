-- requires: _star
SELECT source_name, iso3 FROM mapping
