SELECT CAST(NULL AS VARCHAR) AS "table", CAST(NULL AS VARCHAR) AS missing_column WHERE FALSE
