-- requires: _star
SELECT count(*) AS n_names,
       count(*) FILTER (WHERE tier = 'exact') AS n_exact,
       count(*) FILTER (WHERE tier = 'override') AS n_override,
       count(*) FILTER (WHERE tier = 'excluded') AS n_excluded,
       count(*) FILTER (WHERE tier = 'unresolved') AS n_unresolved,
       coalesce(list_sort(list(source_name) FILTER (WHERE tier = 'excluded')), []) AS excluded_names
FROM resolution
