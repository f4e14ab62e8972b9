-- requires: _star
SELECT source_name, excluded, map_target, n_rules FROM rules
