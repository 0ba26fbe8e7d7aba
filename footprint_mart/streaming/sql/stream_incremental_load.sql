-- fact_id is left out: any unique keys above the stored ones are right.
-- include operators/fact_rows
