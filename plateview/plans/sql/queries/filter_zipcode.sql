SELECT camis, zipcode FROM profiles WHERE zipcode = '11215'
