-- Stored orders with their total to the cent and their UTC day.
SELECT *, TRY_CAST(total_amount::VARCHAR AS DECIMAL(18, 2)) AS amount, (created_at AT TIME ZONE 'UTC')::DATE AS day
FROM stored_orders
