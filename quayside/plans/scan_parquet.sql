SELECT * FROM weather_cities
