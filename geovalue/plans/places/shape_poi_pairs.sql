-- uses: postcode_pois
SELECT * FROM postcode_pois WHERE kind != 'point'
