-- requires: _star
SELECT match_key, iso3, n_lines FROM lookup
