SELECT * FROM int_imp
