SELECT age_bin, unnest(['Feminino', 'Masculino']) AS gender_label FROM $bands
