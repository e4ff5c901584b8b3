FROM $line_items
