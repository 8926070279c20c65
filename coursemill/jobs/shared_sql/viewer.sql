-- The viewer for a column named path.
CASE
    WHEN lower(split_part(path, '.', -1)) IN ('html', 'htm', 'pdf') THEN 'iframe'
    WHEN lower(split_part(path, '.', -1))
        IN ('py', 'js', 'ts', 'tsx', 'css', 'md', 'txt', 'json', 'csv', 'yaml', 'yml', 'ipynb')
        THEN 'code'
END
