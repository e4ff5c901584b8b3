SELECT channel, count(*) AS n_orders FROM stored_orders GROUP BY channel
