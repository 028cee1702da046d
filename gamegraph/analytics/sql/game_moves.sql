SELECT * FROM ply_rows
