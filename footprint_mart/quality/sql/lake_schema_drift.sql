WITH
-- include sources/document_steps
SELECT feed, name AS field_name, json_type, count(*) AS documents,
    count(*) / any_value(considered) AS share, expected
FROM doc_fields JOIN (SELECT feed, count(*) AS considered FROM valid_docs GROUP BY ALL) USING (feed)
WHERE name <> '_id' GROUP BY ALL
