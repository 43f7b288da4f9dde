SELECT message_id, temp, rain, weather_time, bucket FROM $decoded_weather
