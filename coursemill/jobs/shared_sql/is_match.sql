-- Whether an assignment with a column named texts matches a column named term.
term = '' OR len(list_filter(texts, lambda text: contains(text, lower(term)))) > 0
