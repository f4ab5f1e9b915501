SELECT * FROM fct
