-- Every corpus row (copies included) as one message: seq in (id, other columns) order, key = seq
-- as text, payload parsed back to the text and six flags.
SELECT row_number() OVER (ORDER BY id NULLS FIRST, comment_text NULLS FIRST, toxic NULLS FIRST, severe_toxic NULLS FIRST, obscene NULLS FIRST, threat NULLS FIRST, insult NULLS FIRST, identity_hate NULLS FIRST) - 1 AS seq,
       CAST(row_number() OVER (ORDER BY id NULLS FIRST, comment_text NULLS FIRST, toxic NULLS FIRST, severe_toxic NULLS FIRST, obscene NULLS FIRST, threat NULLS FIRST, insult NULLS FIRST, identity_hate NULLS FIRST) - 1 AS VARCHAR) AS key,
       comment_text, toxic, severe_toxic, obscene, threat, insult, identity_hate
FROM comment_corpus
