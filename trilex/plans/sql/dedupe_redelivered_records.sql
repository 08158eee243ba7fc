SELECT record_no, any_value(line) AS line FROM ngram_lines GROUP BY record_no
