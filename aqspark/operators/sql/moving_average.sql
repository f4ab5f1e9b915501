SELECT * FROM moving
