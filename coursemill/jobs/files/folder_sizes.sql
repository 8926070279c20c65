SELECT folder, if(folder = '', 0, len(string_split(folder, '/')))::INTEGER AS depth,
    count(*) AS n_files, sum(size)::BIGINT AS n_bytes,
    first(path ORDER BY size DESC, path) AS largest_path
FROM (
    SELECT DISTINCT path, size, left(path, cut) AS folder
    FROM (SELECT path, octet_length(content) AS size, unnest(range(length(path) + 1)) AS cut
        FROM site_files)
    WHERE cut = 0 OR path[cut + 1] = '/'
)
GROUP BY folder
