-- requires: _star
SELECT source_name, map_target FROM resolution WHERE tier = 'unresolved' AND has_map
