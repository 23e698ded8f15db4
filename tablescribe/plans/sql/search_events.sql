SELECT doc_id, array_to_string(list_sort(list_intersect(words, ['trappola', 'furtività', '20'])), ',') AS matched_terms,
       session_id, raw_text, action, dm_hint
FROM {{worded}} WHERE matched_terms <> ''
