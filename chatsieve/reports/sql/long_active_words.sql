SELECT word FROM ${current_words} WHERE active AND regexp_full_match(word, '\p{L}{5,}')
