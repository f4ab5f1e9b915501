SELECT * FROM daily WHERE measured_date BETWEEN DATE '2025-03-05' AND DATE '2025-03-07'
