-- The CSV round trip returns every corpus row; an empty text reads back as null.
SELECT id, CASE WHEN comment_text = '' THEN NULL ELSE comment_text END AS comment_text, toxic, severe_toxic, obscene, threat, insult, identity_hate
FROM comment_corpus
