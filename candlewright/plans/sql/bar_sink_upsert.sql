WITH $upserted_bars
SELECT * FROM upserted
