-- The link for a column named path, encoded character by character.
array_to_string(list_transform(
    string_split(path, ''),
    lambda mark: CASE WHEN contains(';,/?:@&=+$-_.!~*''()#', mark) THEN mark
        ELSE url_encode(mark) END
), '')
