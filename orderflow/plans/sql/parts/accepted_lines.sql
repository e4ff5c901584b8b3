SELECT * FROM $all_lines WHERE outcome = 'kept'
