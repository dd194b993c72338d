"""Hospital domain: patients, appointments, care records and bills."""
