-- The words to try on the text of m that were forbidden at its ts, in masking order.
SELECT list(word ORDER BY encode(word))
FROM (SELECT d.word FROM word_log d
      WHERE d.ts <= m.ts AND ${may_match}
      GROUP BY d.word
      HAVING arg_max_null(d.flag, d.seq) = 'yes')
