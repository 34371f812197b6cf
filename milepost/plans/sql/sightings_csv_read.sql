SELECT licenseplate, longitude, latitude, city, state, speed FROM sightings
