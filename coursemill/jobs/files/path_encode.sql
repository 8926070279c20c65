SELECT path, $link AS link FROM site_files
