'[ \t]*[+-]?[0-9]+(\.[0-9]+)?[ \t]*'
