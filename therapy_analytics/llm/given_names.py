"""Given names by script and gender."""

from __future__ import annotations

_LATIN_FEMALE = """
Abigail Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alison Amanda Amelia Amina Amy Ana Anastasia Andrea Angela Angelika Anita Anja Anke Ann Anna Anne Annette Annika Antonia Ashley Astrid Aurora
Barbara Beatrice Beatriz Bianca Birgit Bonnie Brenda Brigitte Brittany Camila Camille Carla Carmen Carol Caroline Carolyn Catalina Catherine Cecilia Chantal Charlotte Chiara Chloe Christina Christine Cindy Clara Claire Claudia Cristina Cynthia
Danielle Deborah Debra Denise Diana Diane Dolores Donna Dorothy Ebony Edith Eleanor Elena Elisabeth Elizabeth Elke Ellen Emily Emma Erika Esther Eva Evelyn Fatima Fiona Florence Frances Francesca Franziska Freya
Gabriela Gabriele Gabrielle Georgia Gertrude Gisela Gloria Greta Hannah Harriet Heather Heidi Heike Helen Helena Helga Ines Inga Ingrid Irene Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jean Jennifer Jessica Joan Joanna Josephine Joyce Judith Judy Julia Juliana Julie
Karen Karin Katarzyna Katharina Katherine Kathleen Kathryn Katja Kayla Kelly Kimberly Kirsten Lakshmi Latoya Laura Lauren Layla Leila Lena Leonie Leticia Linda Lisa Louise Lucia Lucy Luisa Lydia
Madison Magdalena Manuela Margaret Margarita Maria Mariam Marie Marilyn Marina Marion Marta Martha Martina Mary Matilda Megan Melanie Melissa Michelle Mildred Miriam Monica Monika Monique Nadia Nadine Nancy Natalia Natalie Nicole Nina Nora Olivia Olga
Pamela Patricia Paula Pauline Petra Phyllis Pilar Priya Rachel Rebecca Renate Renee Rita Rosa Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sarah Shannon Sharon Sheila Shirley Silvia Simone Sofia Sonia Sophia Sophie Stefanie Stephanie Susan Susanne Sylvia
Tamara Tanya Tatiana Teresa Theresa Tiffany Tina Ulrike Ursula Valentina Valerie Vanessa Vera Veronica Victoria Virginia Vivian Wendy Yasmin Yolanda Yvonne Zainab Zoe
Grace Rose Faith Amber
Adèle Agnès Amélie Anaïs Andréa Begoña Célia Céline Chloé Concepción Élise Élodie Encarnación Françoise Geneviève Hélène Inès Inés Jørgine Léa Lucía Małgorzata María Mónica Noémie Raphaëlle Renée Rocío Sofía Sólveig Verónica Zoé Zoë
"""
_LATIN_MALE = """
Aaron Abdul Abdullah Abraham Adam Adrian Ahmad Ahmed Alan Albert Alejandro Alessandro Alexander Alfred Ali Allan Allen Amir Anders Andreas Andrew Andrzej Angus Anthony Antoine Antonio Arjun Arnold Arthur Arturo
Benjamin Bernard Bernd Bernhard Bjorn Boris Bradley Brandon Brian Bruce Bruno Bryan Carlos Charles Christian Christoph Christophe Christopher Claude Colin Craig Dale Damien Daniel Darren David Dennis Derek Dieter Diego Dietmar Dmitri Dominic Donald Douglas Duncan Dylan
Eduardo Edward Edwin Elijah Emmanuel Enrique Eric Erik Ernest Ethan Eugene Fabian Felipe Felix Ferdinand Fernando Florian Francesco Francis Francisco Franz Fred Frederick Friedrich Gabriel Gareth Gary Geoffrey Georg George Gerald Gerhard Giovanni Giuseppe Graham Gregory Guillaume Gustavo
Hans Harold Harry Hassan Heinrich Heinz Helmut Henry Herbert Herman Howard Hugo Hussein Ian Ibrahim Ignacio Igor Isaac Ivan Jacob Jaime Jakub James Jamal Jan Jason Javier Jeffrey Jeremy Jerome Jerry Jesse Joachim Joel Johann Johannes John Jonas Jonathan Jorge Jose Joseph Joshua Juan Julian Justin
Karl Keith Kenneth Kevin Klaus Krzysztof Kyle Larry Lars Lawrence Leonard Leonardo Liam Logan Lorenzo Louis Lucas Ludwig Luigi Luis Lukas Luke Manfred Manuel Marcel Marco Marcus Mario Markus Martin Marvin Mateo Matthew Matthias Maurice Mehmet Michael Michel Miguel Mohamed Mohammad Mohammed Muhammad Mustafa
Nathan Nathaniel Neil Nicholas Nicolas Niklas Nikolai Noah Norman Oliver Omar Oscar Otto Pablo Patrick Paul Pedro Peter Philip Philipp Phillip Pierre Piotr Rafael Rajesh Ralph Ramon Raymond Reinhard Ricardo Richard Robert Roberto Rodrigo Roger Roland Ronald Rudolf Russell Ryan
Salvador Samuel Scott Sean Sebastian Sergio Simon Stanley Stefan Stephen Steven Stuart Sven Terence Terry Theodore Thomas Tim Timothy Tobias Todd Tomasz Travis Tyler Ulrich Umberto Vikram Victor Vincent Vladimir Walter Wayne Werner Wilhelm William Wolfgang Xavier Yusuf Zachary
Mark Frank Jack Dean Grant
Adrián Álvaro André Andrés Ángel Benoît Björn Cédric Clément Fabián Félix François Frédéric Gérard Göran Günter Günther Håkan Iván Jérôme Jesús Joaquín Jörg José João Julián Jürgen Léon Łukasz Martín Mátyás Michał Óscar Paweł Ramón Raúl René Sébastien Sergiú Søren Stéphane Tomás Víctor
"""
_CYRILLIC_FEMALE = """
Алина Алла Анастасия Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Ксения Лариса Лидия Людмила Маргарита Марина Мария Милана
Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Софья Таисия Тамара Татьяна Ульяна Юлия Яна
"""
_CYRILLIC_MALE = """
Александр Алексей Анатолий Андрей Антон Аркадий Арсений Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор
Иван Игорь Илья Кирилл Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Яков Ярослав
"""
_GREEK_FEMALE = """
Αγγελική Άννα Αικατερίνη Βασιλική Γεωργία Δέσποινα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Παναγιώτα Σοφία Χριστίνα
"""
_GREEK_MALE = """
Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ιωάννης Κώστας Κωνσταντίνος Μιχάλης Νικόλαος Νίκος Παναγιώτης Σπύρος Χρήστος
"""
#: A name is replaced by another of its row.
GIVEN_NAMES = {
    ("latin", "female"): _LATIN_FEMALE.split(),
    ("latin", "male"): _LATIN_MALE.split(),
    ("cyrillic", "female"): _CYRILLIC_FEMALE.split(),
    ("cyrillic", "male"): _CYRILLIC_MALE.split(),
    ("greek", "female"): _GREEK_FEMALE.split(),
    ("greek", "male"): _GREEK_MALE.split(),
}
#: Names that are also plain words or places; they count only before a capitalised word.
ALSO_WORDS = set("Amber Aurora Carol Charlotte Dale Dean Ebony Faith Florence Frank Georgia Gloria Grace Grant Jack Jean Logan Madison Mark Rose Victoria Virginia Wayne Вера Надежда Роман София".split())
