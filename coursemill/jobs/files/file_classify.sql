SELECT path, lower(split_part(path, '.', -1)) AS extension, $viewer AS preview_type FROM site_files
