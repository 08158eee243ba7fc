SELECT line FROM ngram_lines
