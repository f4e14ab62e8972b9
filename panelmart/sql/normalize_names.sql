-- requires: _star
SELECT source_name, match_key FROM name_keys
