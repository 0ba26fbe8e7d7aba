WITH
-- include sources/document_steps
SELECT * FROM doc_rows
