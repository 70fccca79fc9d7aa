SELECT e.cell_idx, median(n.delta_summer) AS neighbour_delta_summer, count(*) AS n_neighbours
FROM edges e JOIN yoy c ON c.cell_idx = e.cell_idx JOIN yoy n ON n.cell_idx = e.neighbour_idx
GROUP BY e.cell_idx
