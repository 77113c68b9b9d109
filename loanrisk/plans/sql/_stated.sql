-- The column "text", or null if it stands for no value.
if(text IN ('', 'n/a', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, text)
