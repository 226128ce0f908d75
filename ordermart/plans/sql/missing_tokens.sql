-- Whole cells that stand for "no value".
'n/a', 'na', '--', 'Null', 'NULL', chr(9), '', 'null', 'N/A', 'NA', '<NA>', '#NA', '#N/A',
'#N/A N/A', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
