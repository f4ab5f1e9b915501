SELECT * FROM moving
WHERE city IN ('Velmora', 'Mardhan') AND measured_date BETWEEN DATE '2025-03-10' AND DATE '2025-03-20'
