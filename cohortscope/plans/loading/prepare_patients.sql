SELECT * FROM $prepared
