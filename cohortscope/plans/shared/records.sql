-- The prepared records with their age band, stripped label and broken checks.
SELECT *, $age_bin AS age_bin, $broken AS broken,
    regexp_replace(bp_category_encoded, $padding, '', 'g') AS bp_label
FROM $prepared
