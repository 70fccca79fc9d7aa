SELECT cell_idx, delta_summer, label, loss_rank,
       CAST(row_number() OVER (ORDER BY delta_summer, cell_idx) AS INTEGER) AS position
FROM change ORDER BY delta_summer, cell_idx LIMIT 10
