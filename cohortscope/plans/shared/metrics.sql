SELECT unnest(['smoke', 'alco', 'active', 'cardio']) AS metric
