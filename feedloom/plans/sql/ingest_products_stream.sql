SELECT * FROM ingest_products_job
