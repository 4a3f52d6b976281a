SELECT camis, cuisine FROM profiles WHERE cuisine = upper('pizza')
