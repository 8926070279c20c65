-- The characters that the search box trims.
array_to_string(list_transform(
    [9, 10, 11, 12, 13, 32, 160, 5760] || range(8192, 8203)
        || [8232, 8233, 8239, 8287, 12288, 65279],
    lambda point: chr(point::INTEGER)
), '')
