SELECT * FROM patient_updates WHERE id IS NOT NULL AND op IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_ts DESC NULLS LAST, update_id DESC) = 1
