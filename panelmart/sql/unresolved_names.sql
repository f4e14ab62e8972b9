-- requires: _star
SELECT source_name, CASE WHEN has_map THEN 'bad override' ELSE 'no match' END AS reason
FROM resolution WHERE tier = 'unresolved'
