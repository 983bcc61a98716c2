-- uses: located_messages
SELECT radio, register, device_install_date, longitude, latitude, x, y FROM located_messages
