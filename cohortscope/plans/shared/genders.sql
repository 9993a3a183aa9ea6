SELECT unnest(['Feminino', 'Masculino']) AS gender_label
