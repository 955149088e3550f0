WITH RECURSIVE
{warehouse}
SELECT * FROM mart
