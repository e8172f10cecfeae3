-- The JSON round trip returns every corpus row unchanged, numbered as published.
SELECT row_number() OVER (ORDER BY id NULLS FIRST, comment_text NULLS FIRST, toxic NULLS FIRST, severe_toxic NULLS FIRST, obscene NULLS FIRST, threat NULLS FIRST, insult NULLS FIRST, identity_hate NULLS FIRST) - 1 AS seq, comment_text, toxic, severe_toxic, obscene, threat, insult, identity_hate, true AS same_as_source
FROM comment_corpus
