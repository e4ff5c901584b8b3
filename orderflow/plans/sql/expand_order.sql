FROM $documents
