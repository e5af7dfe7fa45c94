SELECT * FROM @stock_batches
