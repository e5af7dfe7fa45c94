SELECT * FROM @shipping_batches
