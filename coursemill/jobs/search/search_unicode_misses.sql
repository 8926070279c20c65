SELECT request_id, course_pos, n_matches, count(*) AS n_matches_nfc
FROM $search_requests_serve JOIN $entries USING (course_pos)
WHERE len(list_filter(texts, lambda text: contains(nfc_normalize(text), nfc_normalize(term)))) > 0
GROUP BY request_id, course_pos, n_matches
HAVING count(*) > n_matches
