SELECT * FROM $validated WHERE outcome = 'kept'
