-- include operators/fact_rows
